WITH labelled AS (
    SELECT race_ethnicity AS default_label,
        coalesce(
            (SELECT arg_min(label, priority) FROM {{race_rules}} WHERE contains(race_key, pattern)), race_ethnicity
        ) AS revised_label
    FROM {{parsed_staging}}
)
SELECT *, count(*) AS staging_rows,
    (20000 * count(*) // sum(count(*)) OVER (PARTITION BY default_label) + 1) // 2 / 100 AS pct_of_default
FROM labelled
GROUP BY default_label, revised_label
