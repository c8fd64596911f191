-- uses: corporate_payments
FROM corporate_payments
