-- The conversion test and the split test of the table `units` for each value of its struct `cell`.
WITH arms AS (
    SELECT cell,
        count(*) FILTER (variant = 'control') AS nc, count(*) FILTER (variant = 'treatment') AS nt,
        if(nt > 0, avg(converted) FILTER (variant = 'control'), NULL) AS pc,
        if(nc > 0, avg(converted) FILTER (variant = 'treatment'), NULL) AS pt,
        sqrt(avg(converted) * (1 - avg(converted)) * (nc + nt) / nullif(nc * nt, 0)) AS pooled,
        sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt) AS standard_error,
        if(pooled = 0, 0, (pt - pc) / pooled) AS z_score,
        pow(nc - nt, 2) / (nc + nt) AS chi_square
    FROM units GROUP BY cell
),
lift_tested AS (SELECT * EXCLUDE (z), {{normal_tails}} AS p FROM (SELECT *, z_score AS z FROM arms)),
split_tested AS (
    SELECT *, {{normal_tails}} AS q FROM (SELECT *, sqrt(chi_square) AS z FROM lift_tested)
)
SELECT cell.*, nc AS control_users, nt AS treatment_users, pc AS control_rate, pt AS treatment_rate,
    pt - pc AS absolute_lift, if(pc = 0, 0, pt / pc - 1) AS relative_lift, standard_error, z_score,
    if(p < 1e-12, 0, p) AS p_value,
    absolute_lift - 1.959963984540054 * standard_error AS ci_low,
    absolute_lift + 1.959963984540054 * standard_error AS ci_high,
    p < 0.05 AS significant, chi_square, if(q < 1e-12, 0, q) AS srm_p_value, q < 0.01 AS srm_detected
FROM split_tested
