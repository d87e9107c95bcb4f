WITH scored AS (
    SELECT experiment_name, measure AS guardrail, mt - mc AS difference,
           difference / nullif(sqrt(vc / nc + vt / nt), 0) AS z
    FROM {{arm_moments}} WHERE measure <> 'freight_value'
),
tested AS (
    SELECT *, {{normal_tails}} / 2 AS tail,
           if((z > 0) = (guardrail = 'delivery_days'), tail, 1 - tail) AS p
    FROM scored
)
SELECT experiment_name, guardrail, difference, z AS z_score, if(p < 1e-12, 0, p) AS p_value,
    ifnull(p < 0.05, false) AS deteriorated,
    if(min(p) OVER (PARTITION BY experiment_name) < 0.05, 'HOLD', decision) AS final_decision
FROM tested JOIN (SELECT experiment_name, decision FROM {{experiment_readout}}) USING (experiment_name)
