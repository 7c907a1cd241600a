-- However the stream is cut into batches, it ends where the batch job does.
-- uses: apply_break_actions
SELECT * FROM apply_break_actions
