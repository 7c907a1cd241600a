-- uses: action_audit
WITH claims AS (
    SELECT
        trade_id, acted_at, action_id, lower(trim(actor, ' ')) AS claimant,
        coalesce(acted_at - lag(acted_at) OVER turns > INTERVAL 30 MINUTE, true) AS starts_a_spell
    FROM break_actions
    WHERE action_type = 'OWN' AND claimant <> ''
        AND action_id IN (SELECT action_id FROM action_audit WHERE verdict IN ('INSERTED', 'UPDATED'))
    WINDOW turns AS (PARTITION BY trade_id ORDER BY acted_at, action_id)
),
spells AS (
    SELECT *, count_if(starts_a_spell) OVER (PARTITION BY trade_id ORDER BY acted_at, action_id) AS spell FROM claims
)
SELECT
    trade_id,
    min(acted_at) AS started_at,
    max(acted_at) AS ended_at,
    count(DISTINCT claimant) AS claimants,
    first(claimant ORDER BY acted_at, action_id) AS first_claimant,
    last(claimant ORDER BY acted_at, action_id) AS last_claimant
FROM spells
GROUP BY trade_id, spell
HAVING claimants > 1
