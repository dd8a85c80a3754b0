SELECT * EXCLUDE (layer, position)
FROM scores_in_all_layers
WHERE layer = 'marts' AND match_rank <= 10
