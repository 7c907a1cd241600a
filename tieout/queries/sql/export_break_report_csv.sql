-- uses: break_report
SELECT * FROM break_report WHERE priority IN ('HIGH', 'MEDIUM')
