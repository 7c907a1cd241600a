-- uses: break_report
-- staged as: staged_after_delivery
SELECT * FROM break_report
