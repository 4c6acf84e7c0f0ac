SELECT * FROM {{humidity_relative_changes}}
WHERE abs(change_salon) > 0.1 OR abs(change_chambre) > 0.1 OR abs(change_bureau) > 0.1 OR abs(change_exterieur) > 0.1
