-- DuckDB: each language's 2000 strongest collocations, by counting every phrase of up to five words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest(flatten([[words[i:i + k - 1] FOR i IN range(1, len(words) - k + 2)]
                                       FOR k IN range(1, 6)])) AS phrase
          FROM pieces)
    GROUP BY ALL HAVING f >= 100
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), cuts AS (
    SELECT lang, phrase, f AS a, unnest(range(1, len(phrase))) AS k FROM counts
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN counts AS head ON head.lang = cuts.lang AND head.phrase = cuts.phrase[:k]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.phrase = cuts.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), inner_phrases AS (
    SELECT lang, f, unnest(flatten([[phrase[i:i + k - 1] FOR i IN range(1, len(phrase) - k + 2)]
                                    FOR k IN range(2, len(phrase))])) AS part
    FROM counts
), kept AS (
    SELECT scored.* REPLACE (array_to_string(phrase, ' ') AS phrase)
    FROM scored
    ANTI JOIN inner_phrases ON inner_phrases.lang = scored.lang AND part = phrase AND f >= a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept QUALIFY rank <= 2000
