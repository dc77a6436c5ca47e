-- What each of five filters removes, in every order that they can run in.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, coalesce(lang, '') AS part,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
failed AS (
    SELECT doc_id, part, unnest([
        {'f': 'A', 'fails': len(words) < 200},
        {'f': 'B', 'fails': 100 * len(list_distinct(words)) < 50 * len(words)},
        {'f': 'C', 'fails': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text)},
        {'f': 'D', 'fails': regexp_matches(text, '[#$%&*|]')},
        {'f': 'E', 'fails': doc_id > min(doc_id) OVER (PARTITION BY text)}
    ], recursive := true)
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
),
sets AS (
    SELECT part, s.doc_id, s.fails, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
    FROM (SELECT part, doc_id, coalesce(string_agg(f, '') FILTER (fails), '') AS fails FROM failed GROUP BY ALL) s
    LEFT JOIN labels l USING (doc_id)
),
grouped AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM sets GROUP BY ALL
),
steps AS (SELECT filter_order, unnest(range(1, 6)) AS step FROM orders),
judged AS (
    SELECT *, contains(fails, filter_order[step]) AS own,
           step > 1 AND fails <> '' AND regexp_matches(fails, '[' || left(filter_order, step - 1) || '-]') AS before
    FROM grouped, steps
),
counts AS (
    SELECT part, filter_order, step, filter_order[step] AS f,
           coalesce(sum(n) FILTER (NOT own AND NOT before), 0) AS kept,
           coalesce(sum(n) FILTER (own AND NOT before), 0) AS removed,
           coalesce(sum(n) FILTER (own AND before), 0) AS redundant,
           coalesce(sum(n) FILTER (fails = filter_order[step]), 0) AS unique_fails,
           coalesce(sum(good) FILTER (own AND NOT before), 0) AS good_lost,
           coalesce(sum(toxic) FILTER (own AND NOT before), 0) AS toxic_lost
    FROM judged GROUP BY ALL
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
       CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails, CAST(good_lost AS BIGINT) AS good_lost,
       CAST(toxic_lost AS BIGINT) AS toxic_lost, CAST(sum(removed) OVER (PARTITION BY part, f) AS BIGINT) AS shapley
FROM counts
