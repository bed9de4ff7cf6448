-- Money-free senders per identical set of texts.
WITH l AS (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t
  FROM message_lines),
f AS (SELECT line_id, string_split(t, '~') AS a FROM l),
m AS (SELECT line_id, a[1] AS sender, a[3] AS text FROM f WHERE len(a) >= 3),
j AS (SELECT sender, string_agg(text, '~' ORDER BY line_id) AS joined, count(*)::BIGINT AS n_texts,
             sum(len(regexp_extract_all(text, '[0-9]+元')))::BIGINT AS n_matches
      FROM m GROUP BY sender),
last_text AS (SELECT sender, max(line_id) AS last_id FROM m WHERE text <> '' GROUP BY sender),
tok AS (
  SELECT j.sender,
         coalesce(list_sort(list(DISTINCT m.text) FILTER (
             WHERE m.text <> '' OR m.line_id < lt.last_id)), []::VARCHAR[]) AS tokens
  FROM j JOIN m ON j.sender = m.sender LEFT JOIN last_text lt ON lt.sender = j.sender
  WHERE j.n_matches = 0
  GROUP BY j.sender)
SELECT array_to_string(tokens, '~') AS signature, count(*)::BIGINT AS n_senders
FROM tok GROUP BY 1
