-- Senders without money mentions, with joined texts.
WITH l AS (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t
  FROM message_lines),
f AS (SELECT line_id, string_split(t, '~') AS a FROM l),
m AS (SELECT line_id, a[1] AS sender, a[3] AS text FROM f WHERE len(a) >= 3),
j AS (SELECT sender, string_agg(text, '~' ORDER BY line_id) AS joined, count(*)::BIGINT AS n_texts,
             sum(len(regexp_extract_all(text, '[0-9]+元')))::BIGINT AS n_matches
      FROM m GROUP BY sender)
SELECT sender, joined, n_matches::INTEGER AS n_matches FROM j WHERE n_matches = 0
