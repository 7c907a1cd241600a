-- uses: break_report
-- staged as: staged_after_back_out
SELECT * FROM break_report
