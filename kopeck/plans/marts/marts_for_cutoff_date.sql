-- uses: corporate_account
FROM corporate_account WHERE CutoffDt = DATE '2024-03-15'
