-- uses: replayed_actions
SELECT action_id, trade_id, action_type, verdict, if(verdict IN ('INSERTED', 'UPDATED'), break_id, NULL) AS break_id
FROM replayed_actions
