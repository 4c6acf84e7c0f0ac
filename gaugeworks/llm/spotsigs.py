"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

Stopwords are frequent in prose and rare in menus and advertisements. A *spot signature*, a stopword followed by
the next few content words, therefore captures a page's main content and ignores its boilerplate.
"""

import math
import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from gaugeworks.functions import bind_once, exprs, with_columns
from gaugeworks.llm.bundles import bundle_sets, symmetric_difference_expr
from gaugeworks.llm.corpus import stage_to_storage
from gaugeworks.llm.lone_members import count_unique_members
from gaugeworks.llm.tasks import hash_strings, list_array, map_texts, sizes_to_offsets
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.joins import broadcast_if_small, lookup_join, salted_join
from gaugeworks.session import get_parallelism

# Articles, forms of "to be" and the most common conjunctions and prepositions in English, German, French and Spanish.
ANCHORS = frozenset("""
    a an the is are was be of to and that
    der die das den ein eine ist sind und
    le la les un une des du de est et
    el los las una del es y que
    """.split())

# Approximate maximum number of sets per chunk. Large blocks are split into chunks, which are compared pairwise.
CHUNK_SETS = 256
# Approximate sample size for detecting frequent signatures. Affects performance only, never the result.
SAMPLED_SIGNATURES = 500_000
# Approximate maximum number of signatures per task, so that each task can sort in memory.
SIGNATURES_PER_TASK = 1_000_000

_FREQUENT_SAMPLE_THRESHOLD = 10
# Number of signatures per set used for hub comparisons. The chunked comparison finds any edges these miss.
_HUB_SIGNATURES = 2
# Large blocks are spread across tasks, with this many chunks' worth of entries per task.
_CHUNKS_PER_TASK = 4
# Maximum sketch size in 64-bit words. Up to this limit, a sketch uses two bits per signature.
_SKETCH_WORDS = 64
_ALL_SIGNATURES = (
    "if(size(variants) = 1, core, array_union(core, flatten(variants.changes)))"
)
_WORD = re.compile(r"\w+")
# A run of this many words without an anchor is too long for a menu: it is a list, a table or prose in another language.
_LONG_STRETCH = 32


def spot_signatures(
    column: str = "text",
    anchors: Collection[str] = ANCHORS,
    chain: int = 2,
    distance: int = 1,
) -> Column:
    """Return the sorted 64-bit hashes of each text's distinct signatures.

    A signature is an anchor followed by every `distance`-th content word, up to `chain` words. Case and punctuation are
    ignored. If a run without anchors has at least 32 words, or more than half of the text's content words, every word
    in it acts as an anchor. A text without words is used whole as a single signature. Null and empty texts have no
    signatures.
    """
    anchors = frozenset(anchors)

    def extract_signatures(text: bytes) -> np.ndarray:
        content, spots = [], []
        for word in _WORD.findall(text.decode(errors="replace").lower()):
            if word in anchors:
                spots.append((word, len(content)))
            else:
                content.append(word)
        min_run_length = min(_LONG_STRETCH, len(content) // 2 + 1)
        for start, end in pairwise([0, *(pos for _, pos in spots), len(content)]):
            if end - start >= min_run_length:
                spots.extend(zip(content[start:end], range(start + 1, end + 1)))
        offset, span = distance - 1, chain * distance
        chains = [
            f"{word} {' '.join(content[pos + offset : pos + span : distance])}".encode()
            for word, pos in spots
        ]
        return np.sort(hash_strings(set(chains or filter(None, [text]))))

    def process_batch(texts: list[bytes]) -> pa.Array:
        signature_sets = [extract_signatures(text) for text in texts]
        return list_array(
            np.concatenate(signature_sets), sizes_to_offsets(map(len, signature_sets))
        )

    return map_texts(process_batch, "ARRAY<BIGINT>", column)


def as_fingerprint(signatures: str) -> str:
    """Return SQL that encodes a signature set as a string, using 16 hexadecimal digits per signature."""
    return f"lower(concat_ws('', transform({signatures}, signature -> lpad(hex(signature), 16, '0'))))"


def pruned_jaccard(
    one: str, other: str, threshold: float = 0.0, lengths: tuple[str, str] | None = None
) -> str:
    """Return SQL for the Jaccard similarity of two sets, defined as 1 if both are empty.

    Pairs whose lengths alone rule out `threshold` score 0 without being compared. If the full `lengths` are given,
    either set may omit elements that are not in the other.
    """
    left_length, right_length = lengths or (f"size({one})", f"size({other})")
    min_length, max_length = (
        f"{func}({left_length}, {right_length})" for func in ("least", "greatest")
    )
    overlap = f"size(array_intersect({one}, {other}))"
    jaccard = bind_once(
        "common", overlap, f"common / ({left_length} + {right_length} - common)"
    )
    return f"CASE WHEN {max_length} = 0 THEN 1D WHEN {min_length} / {max_length} < {threshold}D THEN 0D ELSE {jaccard} END"


def signature_classes(
    docs: DataFrame, threshold: float = 0.8, signatures: Column | None = None
) -> DataFrame:
    """Cluster near-duplicate documents and return `doc_id` and `class_id` for each row.

    A class is a connected component of documents linked by a Jaccard similarity of at least `threshold`. Its `class_id`
    is its smallest non-null `doc_id`. `signatures` defaults to `spot_signatures()`. Texts without signatures form a
    single class. Other columns are dropped.

    The result is exact without comparing all pairs. Duplicates and near-duplicates are first grouped into bundles,
    which are then blocked by rare signature and length partition. Similar bundles are merged through a hub before the
    rest are compared chunk by chunk. Small sketches filter out false candidates without shuffling the bundles.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must be between 0 and 1")
    signatures = spot_signatures() if signatures is None else signatures
    bundles = stage_to_storage(
        _with_bounds(bundle_sets(docs, signatures, threshold, SIGNATURES_PER_TASK))
    )
    pruned = stage_to_storage(
        _prune_by_unique_signatures(
            bundles.filter("length > 0").drop("doc_ids"), threshold
        )
    )
    sets = stage_to_storage(
        _get_shared_signatures(_with_sketches(pruned, threshold), threshold)
    )

    roots = connected_components(_find_hub_edges(sets, pruned, threshold))
    assignments = _assign_candidate_chunks(
        _build_prefix_index(_with_class(sets, roots), threshold), sets, threshold
    )
    roots = connected_components(
        _find_cross_class_edges(assignments, pruned, threshold).union(roots)
    )

    labeled = _with_class(bundles, roots)
    members = stage_to_storage(
        labeled.selectExpr(
            "explode(doc_ids) AS doc_id", "if(length = 0, -1, class) AS class"
        )
    )
    class_ids = members.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return salted_join(members, class_ids, ["class"], "doc_id").select(
        "doc_id", "class_id"
    )


def _with_bounds(bundles: DataFrame) -> DataFrame:
    """Add a `node` id and size bounds so a bundle can be indexed as the union of its sets, of size `breadth`.

    `length` is the size of the smallest set, so a filter that rejects a match for the bundle holds for all its sets.
    `longest` is the size of the largest set, and `added` is the most signatures that any set has outside the core.
    """
    return with_columns(
        bundles,
        node="monotonically_increasing_id()",
        breadth=f"size({_ALL_SIGNATURES})",
        length="array_min(variants.length)",
        longest="array_max(variants.length)",
        added="array_max(transform(variants, each -> int((each.length + size(each.changes) - size(core)) div 2)))",
    )


def _count_signatures_and_tasks(sets: DataFrame) -> tuple[int, int]:
    """Return the total signature count and the number of tasks to distribute the signatures across."""
    total = sets.agg(F.sum("breadth")).first()[0] or 0
    return total, max(
        get_parallelism(sets.sparkSession), math.ceil(total / SIGNATURES_PER_TASK)
    )


def _prune_by_unique_signatures(bundles: DataFrame, threshold: float) -> DataFrame:
    """Drop bundles known to have too many unshared signatures to reach `threshold`."""
    _, num_tasks = _count_signatures_and_tasks(bundles)
    unique_counts = count_unique_members(
        with_columns(bundles, signatures=_ALL_SIGNATURES), "signatures", num_tasks
    )
    stats = bundles.select("node", "breadth", "length").join(
        unique_counts, "node", "left"
    )
    candidates = stats.filter(
        f"try_divide(breadth - nvl(lone, 0), length) >= {threshold}D"
    ).select("node")
    return bundles.join(
        broadcast_if_small(stage_to_storage(candidates)), "node", "semi"
    )


def _get_shared_signatures(bundles: DataFrame, threshold: float) -> DataFrame:
    """Return one set per bundle with the `signatures` it shares with other bundles, most frequent first.

    Sets that share too few signatures to reach `threshold` are dropped. Counts of frequent signatures are estimated
    from a sample to avoid shuffling a hot key to a single task. Any order is correct as long as all sets use it.
    `commonness` tracks the mean log count of a set's signatures, so it is highest at the centre of a cluster.
    """
    postings = bundles.selectExpr("node", f"explode({_ALL_SIGNATURES}) AS signature")
    total, num_tasks = _count_signatures_and_tasks(bundles)
    fraction = min(1.0, SAMPLED_SIGNATURES / max(total, 1))
    sampled = (
        postings.sample(fraction, seed=0)
        .groupBy("signature")
        .count()
        .filter(f"count >= {_FREQUENT_SAMPLE_THRESHOLD}")
    )
    frequent = broadcast(
        stage_to_storage(with_columns(sampled, count=f"bigint(count / {fraction}D)"))
    )
    rare = postings.join(frequent, "signature", "anti").repartition(
        num_tasks, "signature"
    )
    rare = with_columns(rare, count="count(*) OVER (PARTITION BY signature)")
    shared = (
        rare.filter("count > 1")
        .unionByName(postings.join(frequent, "signature"))
        .repartition(num_tasks, "node")
    )
    sorted_expr = "sort_array(collect_list(struct(count, signature)), false).signature AS signatures"
    sets = shared.groupBy("node").agg(
        *exprs(
            sorted_expr, "count(*) AS breadth", "sum(floor(16 * log2(count))) AS weight"
        )
    )
    sets = with_columns(
        sets.join(bundles.select("node", "length", "sketches"), "node"),
        commonness="weight / length",
    )
    return sets.filter(f"breadth / length >= {threshold}D").drop("weight")


def _partition(threshold: float, length: str = "length", step: str = "step") -> str:
    """Return SQL for a set's length partition, offset by `step`."""
    return f"(floor(ln({length}) / {1e-9 - math.log(threshold)}D) + {step})"


def _with_sketches(bundles: DataFrame, threshold: float) -> DataFrame:
    """Add bitmap `sketches` of the core, one sized for each length partition the bundle spans and one for the next.

    Each signature flips one bit, so the Hamming distance of two sketches is a lower bound on that of their sets
    (Sandes, Teodoro and Melo, "Bitmap Filter", 2020). A sketch's `size` allows for signatures added by variants.
    """
    steps = f"sequence(0, int({_partition(threshold, 'longest', '1')} - {_partition(threshold, step='0')}))"
    num_words = f"int(least(ceil(2 * pow({threshold}D, -{_partition(threshold)}) / 64), {_SKETCH_WORDS}))"
    bit_positions = bind_once(
        "words", num_words, "transform(core, s -> int(pmod(xxhash64(s), 64 * words)))"
    )
    word = "aggregate(filter(places, bit -> bit div 64 = word), 0L, (bits, bit) -> bits ^ shiftleft(1L, bit % 64))"
    bitmap = bind_once(
        "places",
        bit_positions,
        f"transform(sequence(0, {num_words} - 1), word -> {word})",
    )
    sketch = f"struct(size(core) + 2 * added AS size, {bitmap} AS bits)"
    return with_columns(bundles, sketches=f"transform({steps}, step -> {sketch})")


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index with one row per set and `block`, a hash of prefix signature and length partition.

    Partition bounds grow by a factor of 1 / `threshold`, so similar sets fall in the same or adjacent partitions. With
    signatures ordered rarest first, similar sets share one in their prefixes, the first `1 - threshold` of each set.
    """
    # Unshared signatures sort first and need no index entry, so count positions from the most frequent end.
    sets = with_columns(sets, steps="size(sketches)")
    ranked = sets.selectExpr(
        "node",
        "length",
        "class",
        "steps",
        "posexplode(signatures) AS (commoner, signature)",
    )
    return _with_blocks(
        with_columns(ranked.filter(_is_in_prefix(threshold)), remaining="commoner + 1"),
        threshold,
    )


def _is_in_prefix(threshold: float) -> str:
    """Return SQL for the prefix filter, where `commoner` is the number of more frequent signatures in the set."""
    return f"(commoner + 1) / length >= {threshold}D"


def _with_blocks(postings: DataFrame, threshold: float) -> DataFrame:
    exploded = with_columns(postings, step="explode(sequence(0, steps - 1))")
    return with_columns(exploded, block=f"xxhash64(signature, {_partition(threshold)})")


def _passes_positional_filter(threshold: float) -> str:
    """Return SQL testing whether `entry` and `partner` both have enough remaining signatures to reach `threshold`."""
    return _meets_jaccard_threshold(
        "least(entry.remaining, partner.remaining)", threshold
    )


def _is_candidate_pair(threshold: float) -> str:
    """Return SQL testing whether `entry` and `partner`, from the same block, pass the positional and bitmap filters."""
    bit_diffs = "zip_with(entry.sketch.bits, partner.sketch.bits, (mine, theirs) -> bit_count(mine ^ theirs))"
    max_overlap = f"aggregate({bit_diffs}, entry.sketch.size + partner.sketch.size, (rest, bits) -> rest - bits) div 2"
    return f"{_passes_positional_filter(threshold)} AND {bind_once('overlap', max_overlap, _meets_jaccard_threshold('overlap', threshold))}"


def _meets_jaccard_threshold(overlap: str, threshold: float) -> str:
    return f"{overlap} / greatest(entry.length + partner.length - {overlap}, 1) >= {threshold}D"


def _as_join_side(bundles: DataFrame, name: str) -> DataFrame:
    """Wrap each row in a struct column for use as the `entry` or `partner` side of a join."""
    return (
        bundles.drop("breadth")
        .withColumnRenamed("longest", "remaining")
        .selectExpr(f"struct(*) AS {name}")
    )


def _is_similar(threshold: float) -> str:
    """Return SQL testing whether any set in bundle `entry` reaches `threshold` with any set in bundle `partner`.

    The symmetric difference of two variants is the XOR of both cores and both sets of changes.
    """
    max_overlap = (
        "size(array_intersect(entry.core, partner.core)) + entry.added + partner.added"
    )
    distance = "size(rest) + size(theirs.changes) - 2 * size(array_intersect(rest, theirs.changes))"
    overlap = f"(mine.length + theirs.length - ({distance})) div 2"
    is_match = bind_once(
        "common",
        overlap,
        f"common / (mine.length + theirs.length - common) >= {threshold}D",
    )
    matches_partner = bind_once(
        "rest",
        symmetric_difference_expr("cores", "mine.changes"),
        f"exists(partner.variants, theirs -> {is_match})",
    )
    any_match = bind_once(
        "cores",
        symmetric_difference_expr("entry.core", "partner.core"),
        f"exists(entry.variants, mine -> {matches_partner})",
    )
    prefilter = f"{_passes_positional_filter(threshold)} AND {bind_once('overlap', max_overlap, _meets_jaccard_threshold('overlap', threshold))}"
    return f"{prefilter} AND ({pruned_jaccard('entry.core', 'partner.core', threshold)} >= {threshold}D OR {any_match})"


def _find_hub_edges(sets: DataFrame, bundles: DataFrame, threshold: float) -> DataFrame:
    """Return similarity edges between each set and the hubs of a few of its blocks.

    A block's hub is its set with the highest `commonness`. Near-duplicates tend to share a hub.
    """
    prefix = f"filter(signatures, (signature, commoner) -> {_is_in_prefix(threshold)})"
    sets = with_columns(sets, steps="size(sketches)")
    postings = with_columns(
        sets, signature=f"explode(slice(sort_array({prefix}), 1, {_HUB_SIGNATURES}))"
    )
    entry = "struct(commonness, node, length, breadth AS remaining, sketches[step] AS sketch) AS entry"
    index = _with_blocks(postings, threshold).selectExpr("block", entry)
    hubs = index.groupBy("block").agg(*exprs("max(entry) AS partner"))
    pairs = salted_join(index, hubs, ["block"], "entry.node")
    pairs = pairs.filter(
        f"entry.node != partner.node AND {_is_candidate_pair(threshold)}"
    )
    pairs = stage_to_storage(
        pairs.selectExpr("entry.node AS one", "partner.node AS other").distinct()
    )
    pairs = pairs.join(
        with_columns(_as_join_side(bundles, "entry"), one="entry.node"), "one"
    )
    pairs = salted_join(
        pairs,
        with_columns(_as_join_side(bundles, "partner"), other="partner.node"),
        ["other"],
        "one",
    )
    return pairs.filter(_is_similar(threshold)).select("one", "other")


def _find_multi_class_blocks(index: DataFrame) -> DataFrame:
    """Return each `block` that contains multiple classes, with its `size` and `largest` class.

    Sets that share a passage produce many blocks with the same members. Only the one with the highest `remaining`
    needs to be compared, so the duplicates are dropped.
    """
    class_stats = index.groupBy("block", "class").agg(
        *exprs(
            "count(*) AS count",
            "bit_xor(xxhash64(node)) AS nodes",
            "max(remaining) AS remaining",
        )
    )
    block_stats = class_stats.groupBy("block").agg(
        *exprs("max(struct(count, class)) AS largest", "sum(count) AS size"),
        *exprs("bit_xor(nodes) AS nodes", "max(remaining) AS remaining"),
    )
    multi_class = block_stats.filter("size > largest.count").groupBy(
        "nodes", "size", "largest"
    )
    return multi_class.agg(*exprs("max(struct(remaining, block)).block AS block")).drop(
        "nodes"
    )


def _assign_chunks(index: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each set to a single `chunk` and return every `entry` of the multi-class blocks.

    A set's chunk is derived from its largest block, which keeps clusters together. That block's largest class gets
    dedicated chunks, since they do not need to be compared with each other.
    """
    _, num_tasks = _count_signatures_and_tasks(sets)
    postings = lookup_join(
        index, stage_to_storage(_find_multi_class_blocks(index)), ["block"], "node"
    ).repartition(num_tasks, "node")
    num_chunks = f"ceil(if(class = largest.class, largest.count, size - largest.count) / {CHUNK_SETS})"
    assignment = f"struct(size, block, xxhash64(block, class = largest.class, pmod(xxhash64(node), {num_chunks})) AS chunk)"
    assigned = with_columns(
        postings, chunk=f"(max({assignment}) OVER (PARTITION BY node)).chunk"
    )
    entry = "struct(node, class, chunk, length, remaining, sketches[step] AS sketch) AS entry"
    return assigned.join(sets.select("node", "sketches"), "node").selectExpr(
        "block", "size", entry
    )


def _assign_candidate_chunks(
    index: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return each `node` with its `class` and `chunk`, once per `host` chunk that has a candidate in another class."""
    entries = stage_to_storage(_assign_chunks(index, sets))
    entries_per_task = _CHUNKS_PER_TASK * CHUNK_SETS
    is_candidate = (
        f"partner -> entry.class != partner.class AND {_is_candidate_pair(threshold)}"
    )

    _, num_tasks = _count_signatures_and_tasks(sets)
    small = entries.filter(f"size <= {entries_per_task}").repartition(
        num_tasks, "block"
    )
    small = with_columns(
        small, partners="collect_list(entry) OVER (PARTITION BY block)"
    )
    small = small.selectExpr(
        "entry",
        f"explode(array_distinct(filter(partners, {is_candidate}).chunk)) AS host",
    )

    large = entries.filter(f"size > {entries_per_task}")
    host_chunks = large.groupBy("block", col("entry.chunk").alias("host")).agg(
        *exprs(
            "struct(min(entry.length) AS length, max(entry.remaining) AS remaining) AS partner"
        ),
        *exprs(
            "if(min(entry.class) = max(entry.class), min(entry.class), NULL) AS only_class"
        ),
        *exprs("collect_list(entry) AS partners"),
    )
    large = salted_join(
        large,
        host_chunks,
        ["block"],
        f"pmod(xxhash64(entry.node), ceil(size / {entries_per_task}))",
    )
    large = large.filter(
        f"NOT entry.class <=> only_class AND {_passes_positional_filter(threshold)} AND exists(partners, {is_candidate})"
    )
    assignments = small.union(large.select("entry", "host"))
    return stage_to_storage(
        assignments.select(
            "entry.node", "entry.class", "entry.chunk", "host"
        ).distinct()
    )


def _find_cross_class_edges(
    assignments: DataFrame, bundles: DataFrame, threshold: float
) -> DataFrame:
    """Return similarity edges between classes. Bundles are shuffled once per candidate chunk, not once per pair."""
    candidates = bundles.join(assignments, "node")
    join_condition = expr("entry.host = partner.chunk AND entry.chunk = partner.host")
    pairs = _as_join_side(candidates, "entry").join(
        _as_join_side(candidates, "partner"), join_condition
    )
    matches = pairs.filter(f"entry.class < partner.class AND {_is_similar(threshold)}")
    return matches.selectExpr("entry.class AS one", "partner.class AS other")


def _with_class(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(rows, roots, ["node"], "node", "left")
    return with_columns(joined, **{"class": "nvl(root, node)"}).drop("root")
