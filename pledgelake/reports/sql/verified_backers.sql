SELECT email, country, verified
FROM backers JOIN verifies USING (email) WHERE verified <= DATE '2025-06-01'
