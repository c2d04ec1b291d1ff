-- Visits each group's pairs one after another. The input's match_by is 'text' or 'theme'.
WITH RECURSIVE duels AS MATERIALIZED (
    SELECT p.span_group, winner, loser, w.match_by, w.theme AS winner_theme, l.theme AS loser_theme,
           w.theme_text, l.theme_text AS loser_text,
           row_number() OVER (PARTITION BY p.span_group ORDER BY a, b) AS step
    FROM {{overlapping_pairs($input)}} p
    JOIN $input w ON w.place = winner
    JOIN $input l ON l.place = loser
), votes AS MATERIALIZED {{text_votes(duels)}},
visits AS MATERIALIZED (
    SELECT d.*, w.label, l.label AS loser_label
    FROM duels d
    LEFT JOIN votes w ON w.theme_text = d.theme_text
    LEFT JOIN votes l ON l.theme_text = d.loser_text
), history AS (
    SELECT DISTINCT span_group, 0::BIGINT AS step, []::BIGINT[] AS turned, NULL::BIGINT AS lost
    FROM duels
    UNION ALL
    SELECT span_group, step,
           if(winner_now <> loser_now
              AND if(match_by = 'text', label IN (theme_text, loser_text), label = loser_now),
              list_append(turned, winner), turned),
           if(winner_now <> loser_now, loser, NULL)
    FROM (
        SELECT v.*, turned,
               if(list_contains(turned, winner), label, winner_theme) AS winner_now,
               if(list_contains(turned, loser), loser_label, loser_theme) AS loser_now
        FROM history h JOIN visits v ON v.span_group = h.span_group AND v.step = h.step + 1
    )
), relabelled AS (
    SELECT DISTINCT winner, label FROM visits WHERE winner IN (SELECT turned[-1] FROM history)
)
SELECT s.* REPLACE (
    coalesce(r.label, s.theme) AS theme,
    if(s.place IN (SELECT lost FROM history), 0, s.relevant) AS relevant
)
FROM $input s LEFT JOIN relabelled r ON r.winner = s.place
