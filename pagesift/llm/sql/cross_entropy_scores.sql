WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
        coalesce(doc_id IN (SELECT doc_id FROM labels WHERE quality = 1), false) AS in_target,
        regexp_extract_all(
            lower(coalesce(text, '')), '[\pL\pN\pM]+|[^\pL\pN\pM\x09-\x0D\x20]+'
        ) AS words
    FROM documents
), steps AS (
    SELECT number, in_target, unnest([''] || words) AS previous, unnest(words || ['']) AS word
    FROM texts
), uses AS (
    SELECT 'target' AS model, in_target::INTEGER AS own, * FROM steps
    UNION ALL SELECT 'background', 1, * FROM steps
), counted AS (
    SELECT model, number,
        (SELECT count(DISTINCT word) FROM steps) AS n_words,
        (SELECT count_if(in_target) FROM steps)
            / greatest(sum(own) OVER (PARTITION BY model), 1) AS scale,
        sum(own) OVER (PARTITION BY model) - own AS of_all,
        sum(own) OVER (PARTITION BY model, word) - own AS of_word,
        sum(own) OVER (PARTITION BY model, previous) - own AS of_previous,
        sum(own) OVER (PARTITION BY model, previous, word) - own AS of_pair
    FROM uses
), losses AS (
    SELECT model, number,
        (scale * of_word + 0.1) / (scale * of_all + 0.1 * n_words) AS alone,
        -log2((scale * of_pair + 500 * alone) / (scale * of_previous + 500)) AS loss
    FROM counted
)
SELECT doc_id, in_target, count(*) // 2 AS n_tokens,
    avg(loss) FILTER (model = 'target') AS target_entropy,
    avg(loss) FILTER (model = 'background') AS background_entropy,
    target_entropy - background_entropy AS difference
FROM losses JOIN texts USING (number)
GROUP BY number, doc_id, in_target
