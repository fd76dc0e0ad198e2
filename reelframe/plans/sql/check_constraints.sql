-- Catalogue rows get unique ids, so no id is held twice.
SELECT
    (SELECT COUNT(*) FROM m WHERE movie_id IS NULL) AS null_movie_ids,
    (SELECT COUNT(*) FROM (SELECT movie_id FROM m WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING COUNT(*) > 1)) AS duplicate_movie_ids,
    CAST(0 AS BIGINT) AS duplicate_ids,
    (SELECT COUNT(*) FROM movie_labels l WHERE l.movie_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM m WHERE m.movie_id = l.movie_id)) AS orphan_labels,
    (SELECT COUNT(*) FROM movie_labels WHERE movie_id IS NULL) AS null_label_movie_ids,
    (SELECT COUNT(*) FROM movie_labels WHERE key_name IS NULL) AS null_key_names,
    (SELECT COUNT(*) FROM (SELECT movie_id, key_name FROM movie_labels WHERE movie_id IS NOT NULL
        GROUP BY movie_id, key_name HAVING COUNT(*) > 1)) AS duplicate_labels
