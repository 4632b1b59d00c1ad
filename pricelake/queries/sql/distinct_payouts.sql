-- Payouts that are equal in all but their id count once.
SELECT DISTINCT * EXCLUDE (distribution_id) FROM security_distributions
