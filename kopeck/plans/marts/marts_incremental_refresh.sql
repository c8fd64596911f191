-- uses: corporate_info
SELECT *, EXISTS (FROM ledger_operations WHERE date_op = CutoffDt AND load_date > DATE '2024-03-28') AS refreshed
FROM corporate_info
