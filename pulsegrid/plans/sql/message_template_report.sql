-- Message texts with every run of ASCII digits replaced by '#'.
WITH l AS (
  SELECT regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t FROM message_lines),
f AS (SELECT string_split(t, '~') AS a FROM l),
m AS (SELECT a[1] AS sender, a[3] AS text FROM f WHERE len(a) >= 3)
SELECT regexp_replace(text, '[0-9]+', '#', 'g') AS template, count(*)::BIGINT AS messages,
       count(DISTINCT text)::BIGINT AS texts, count(DISTINCT sender)::BIGINT AS senders
FROM m GROUP BY ALL
