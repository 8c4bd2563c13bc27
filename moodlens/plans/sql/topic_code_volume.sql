-- topic_code_volume: DuckDB SQL over views named after the tables.
WITH numbered AS (
  SELECT row_number() OVER () AS id, replace(themes, 'İ', 'i') AS themes,
    CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN CAST(try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') AS DATE) END AS day
  FROM articles
), items AS (
  SELECT id, day, split_part(unnest(string_split(lower(themes), ';')), ',', 1) AS code FROM numbered
), flagged AS (
  SELECT id, day, code, regexp_matches(code, (SELECT pattern FROM match_rules WHERE rule = 'topic')) AS on_topic FROM items WHERE code <> ''
), deciding AS (
  SELECT id, min(code) AS code FROM flagged WHERE on_topic GROUP BY id HAVING count(DISTINCT code) = 1
)
SELECT f.day, f.code, count(*) AS n_items, count(DISTINCT f.id) AS n_rows, any_value(f.on_topic) AS on_topic, count(DISTINCT d.id) AS n_decisive
FROM flagged f LEFT JOIN deciding d ON f.id = d.id AND f.code = d.code
GROUP BY f.day, f.code
