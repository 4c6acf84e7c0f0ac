"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

Each word and word stem in a text adds its weight to the text's *evidence*, and the score is
`1 - exp(-evidence)`. This is a noisy-OR model: one insult flags a text of any length, and benign words can
neither accumulate into a false positive nor mask a toxic term. Training swaps the identity terms in the labelled
sentences and penalises the squared change in evidence (counterfactual pairing: Garg et al., "Counterfactual Fairness
in Text Classification through Robustness", 2019).
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    explode,
    expr,
    xxhash64,
)

from gaugeworks.functions import exprs
from gaugeworks.llm.corpus import (
    stash_input_columns,
    stage_to_storage,
    restore_input_columns,
)
from gaugeworks.llm.tasks import map_texts
from gaugeworks.workspace import short_lived_results

# Terms that identify a group of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "arab",
        "latino",
        "mexican",
        "indian",
        "chinese",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")
# Stems are word prefixes, which let weights generalise across forms of the same word.
_STEM_LENGTHS = range(3, 9)
# Minimum association with the toxic label (as a log-likelihood ratio) for a feature to be selected.
_MIN_ASSOCIATION = 7.0
# Smoothing pseudocount: each feature is treated as also occurring in this many non-toxic texts.
_PRIOR_CLEAN_TEXTS = 1.0
_ITERATIONS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with a baseline evidence (intercept) and a weight per word or stem."""

    base: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        return self.scores([text])[0]

    def scores(self, texts: Iterable[str]) -> list[float]:
        """Return the `score` of each text. Only words that share a prefix with a model feature are featurized."""
        prefix_length = _STEM_LENGTHS[0]
        prefixes = {feature[:prefix_length] for feature in self.weights}
        scores = []
        for text in texts:
            words = [
                word
                for word in set(_WORD.findall(text.lower()))
                if word[:prefix_length] in prefixes
            ]
            evidence = math.fsum(
                self.weights.get(feature, 0) for feature in _extract_features(words)
            )
            scores.append(-math.expm1(-self.base - evidence))
        return scores


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 4.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 40_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Train a model on the texts in `docs` whose `doc_id` is labelled 0 or 1 in `labels.toxic`.

    `fairness` is the weight of the counterfactual penalty; 0 disables it. Training uses at most `max_examples` labelled
    ids, sampled by hash. Weights are fitted for the identity terms plus the `max_features` features most associated
    with toxicity. Null ids and labels are ignored, texts are deduplicated, and conflicting labels resolve to toxic.
    With no training examples, every text scores 0.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated_docs = labelled_docs.groupBy("text").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    identity_features = sorted(
        _extract_features([term for terms in identity_terms for term in terms])
    )
    penalty_matrix = np.zeros((len(identity_features),) * 2)
    with short_lived_results():
        examples = stage_to_storage(
            _featurize_examples(deduplicated_docs, identity_terms)
        )
        feature_names = list(
            dict.fromkeys(identity_features + _select_features(examples, max_features))
        )
        for row_feature, col_feature, total in _build_penalty_matrix(
            examples
        ).collect():
            penalty_matrix[
                feature_names.index(row_feature), feature_names.index(col_feature)
            ] = (2 * fairness * total)
        base, weights = _fit(
            _count_feature_patterns(examples, feature_names),
            len(feature_names),
            penalty_matrix,
        )
    return ToxicityModel(
        base,
        {
            name: weight
            for name, weight in zip(feature_names, weights.tolist())
            if weight > 1e-4
        },
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each full text, replacing any existing `score` column.

    Null and empty texts get the model's base rate. Only `text` is read, so null ids and duplicate rows are scored
    as usual. Empty input produces empty output.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            model.scores(text.decode(errors="replace") for text in texts), pa.float64()
        )

    return docs.withColumn("score", map_texts(score_batch, "DOUBLE"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return restore_input_columns(
        with_toxicity(stash_input_columns(docs, text="text"), model).filter(
            col("score") < threshold
        )
    )


def _extract_features(words: Sequence[str]) -> set[str]:
    unique_words = set(words)
    return unique_words | {
        word[:length] + "-"
        for length in _STEM_LENGTHS
        for word in unique_words
        if len(word) > length
    }


def _counterfactual_changes(
    text: str, group_by_term: dict[str, Sequence[str]]
) -> Iterator[list[tuple[str, float]]]:
    """Yield the features added (positive) and removed (negative) by each identity term swap in each sentence.

    Deltas are scaled so that summing a sentence's squared changes gives the mean over its swaps.
    """
    for words in map(_WORD.findall, _SENTENCE.findall(text)):
        mentioned = {term: group_by_term[term] for term in group_by_term.keys() & words}
        num_variants = max(map(len, mentioned.values()), default=1) - 1
        for shift in range(num_variants):
            swaps = {
                term: group[group.index(term) - 1 - shift % (len(group) - 1)]
                for term, group in mentioned.items()
            }
            before, after = _extract_features(words), _extract_features(
                [swaps.get(word, word) for word in words]
            )
            yield [
                (feature, (1 if feature in after else -1) / math.sqrt(num_variants))
                for feature in before ^ after
            ]


def _featurize_examples(
    labelled_docs: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the `toxic` label, `features` and counterfactual `changes` for each example."""
    group_by_term = {
        term: tuple(terms)
        for terms in identity_terms
        if len(terms) > 1
        for term in terms
    }
    change_type = pa.list_(pa.struct({"feature": pa.string(), "amount": pa.float64()}))
    arrow_type = pa.struct(
        {"features": pa.list_(pa.string()), "changes": pa.list_(change_type)}
    )

    def featurize_batch(texts: list[bytes]) -> pa.Array:
        rows = []
        for text in (text.decode(errors="replace").lower() for text in texts):
            features = _extract_features(_WORD.findall(text))
            changes = (
                []
                if features.isdisjoint(group_by_term)
                else list(_counterfactual_changes(text, group_by_term))
            )
            rows.append((list(features), changes))
        return pa.array(rows, arrow_type)

    changes_ddl = "ARRAY<ARRAY<STRUCT<feature: STRING, amount: DOUBLE>>>"
    result = map_texts(
        featurize_batch, f"features ARRAY<STRING>, changes {changes_ddl}"
    )
    return labelled_docs.select("toxic", result.alias("result")).select(
        "toxic", "result.*"
    )


def _select_features(examples: DataFrame, max_features: int) -> list[str]:
    """Return the top features with an above-average toxicity rate, ranked by log-likelihood ratio."""
    base_rate = examples.agg(avg("toxic")).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return []
    by_feature = examples.select("toxic", explode("features").alias("feature")).groupBy(
        "feature"
    )
    candidates = by_feature.agg(
        *exprs("count(*) AS texts", "avg(toxic) AS share")
    ).filter(col("share") > base_rate)
    association = f"texts * (share * ln(share / {base_rate}D) + nvl((1 - share) * ln((1 - share) / {1 - base_rate}D), 0))"
    ranked = candidates.withColumn("association", expr(association)).filter(
        col("association") >= _MIN_ASSOCIATION
    )
    return [
        row.feature
        for row in ranked.orderBy(desc("association"), "feature")
        .limit(max_features)
        .collect()
    ]


def _build_penalty_matrix(examples: DataFrame) -> DataFrame:
    """Compute the matrix Q over the identity features such that w'Qw is the sum of squared changes in evidence."""
    changes = examples.select(explode("changes").alias("change"))
    feature_pairs = changes.withColumn("one", explode("change")).withColumn(
        "other", explode("change")
    )
    by_cell = feature_pairs.groupBy(
        *exprs("one.feature AS row", "other.feature AS column")
    )
    return by_cell.agg(expr("sum(one.amount * other.amount)"))


def _count_feature_patterns(examples: DataFrame, feature_names: list[str]) -> pa.Table:
    """Count examples by label and set of selected features. `numbers` holds indices into `feature_names`."""

    def to_feature_indices(features: pa.Array) -> pa.Array:
        index_by_name = {name: index for index, name in enumerate(feature_names)}
        indices_by_row = (
            sorted(index_by_name[name] for name in index_by_name.keys() & row.as_py())
            for row in features
        )
        return pa.array(indices_by_row, pa.list_(pa.int32()))

    indices = arrow_udf(to_feature_indices, "ARRAY<INT>")(
        F.filter("features", lambda feature: feature.isin(feature_names))
    )
    return (
        examples.select("toxic", indices.alias("numbers"))
        .groupBy("toxic", "numbers")
        .count()
        .toArrow()
    )


def _fit(
    patterns: pa.Table, num_features: int, penalty_matrix: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the base evidence and weights by minimising log loss plus `w' penalty_matrix w / 2` on the leading weights.

    Each iteration distributes responsibility for every toxic text across its features (as in EM) and bounds the penalty
    with a separable quadratic. Each weight update then solves a quadratic equation, and the loss never increases.
    """
    if not patterns.num_rows:
        return 0.0, np.zeros(num_features)
    indices = patterns["numbers"].combine_chunks()
    pattern_idx = indices.value_parent_indices().to_numpy()
    feature_idx = indices.flatten().to_numpy()
    counts = patterns["count"].to_numpy()
    toxic = patterns["toxic"].to_numpy()
    feature_counts = (
        np.bincount(feature_idx, counts[pattern_idx], num_features) + _PRIOR_CLEAN_TEXTS
    )
    num_penalised = len(penalty_matrix)
    curvature = np.pad(
        np.abs(penalty_matrix).sum(axis=1), (0, num_features - num_penalised)
    )
    base, weights = 0.1, np.full(num_features, 0.1)
    for _ in range(_ITERATIONS):
        evidence = base + np.bincount(pattern_idx, weights[feature_idx], len(counts))
        scaled_counts = counts * toxic / np.maximum(-np.expm1(-evidence), 1e-12)
        responsibility = weights * np.bincount(
            feature_idx, scaled_counts[pattern_idx], num_features
        )
        slope = (
            feature_counts
            + np.pad(
                penalty_matrix @ weights[:num_penalised],
                (0, num_features - num_penalised),
            )
            - curvature * weights
        )
        numerator = np.sqrt(slope**2 + 4 * curvature * responsibility) - slope
        weights = np.divide(
            numerator,
            2 * curvature,
            out=responsibility / feature_counts,
            where=curvature > 0,
        )
        base *= scaled_counts.sum() / (counts.sum() + _PRIOR_CLEAN_TEXTS)
    return float(base), weights
