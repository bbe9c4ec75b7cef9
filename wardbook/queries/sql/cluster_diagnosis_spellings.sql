WITH RECURSIVE spellings AS (
    SELECT primary_diagnosis AS spelling, count(*) AS admissions,
        regexp_replace(strip_accents(upper(spelling)), '[^\p{L}\p{Nd}]', '', 'g') AS form,
        regexp_replace(form, '\P{Nd}', '', 'g') AS digits
    FROM discharges
    WHERE primary_diagnosis IS NOT NULL
    GROUP BY primary_diagnosis
), links AS MATERIALIZED (
    SELECT a.spelling, b.spelling AS other
    FROM spellings AS a JOIN spellings AS b USING (digits)
    WHERE a.form <> '' AND b.form <> ''
        AND if(abs(length(a.form) - length(b.form)) <= 1, levenshtein(a.form, b.form) <= 1, false)
), reached (spelling, other) AS (
    SELECT spelling, spelling FROM spellings
    UNION
    SELECT reached.spelling, links.other FROM reached JOIN links ON links.spelling = reached.other
)
SELECT own.spelling AS primary_diagnosis, own.admissions,
    first(mate.spelling ORDER BY mate.admissions DESC, mate.spelling) AS canonical_diagnosis,
    sum(mate.admissions)::BIGINT AS cluster_admissions
FROM reached
JOIN spellings AS own ON own.spelling = reached.spelling
JOIN spellings AS mate ON mate.spelling = reached.other
GROUP BY ALL
