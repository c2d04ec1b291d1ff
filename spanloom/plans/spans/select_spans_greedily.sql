WITH RECURSIVE hits AS MATERIALIZED {{filter_span_hits}},
ordered AS {{in_id_order(hits)}},
turns AS MATERIALIZED (
    SELECT span_id, comment_unique_key, stronger, row_number() OVER (
        PARTITION BY comment_unique_key ORDER BY length(theme_text) DESC, span_id
    ) AS step
    FROM hits LEFT JOIN (
        SELECT loser, list(winner) AS stronger FROM {{overlapping_pairs(ordered)}} GROUP BY loser
    ) ON loser = span_id
), history AS (
    SELECT span_id, comment_unique_key, step, NULL::BIGINT AS blocked_by, [span_id] AS chosen
    FROM turns WHERE step = 1
    UNION ALL
    SELECT span_id, comment_unique_key, step, blocker,
           if(blocker IS NULL, list_append(chosen, span_id), chosen)
    FROM (
        SELECT t.*, chosen,
               list_filter(chosen, lambda id: list_contains(stronger, id))[1] AS blocker
        FROM history h JOIN turns t
          ON t.comment_unique_key = h.comment_unique_key AND t.step = h.step + 1
    )
)
SELECT span_id, comment_unique_key, blocked_by IS NULL AS kept, blocked_by FROM history
