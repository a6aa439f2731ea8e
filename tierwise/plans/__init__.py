"""Layer plans: silver cleaning, gold star schema, checks, audits and reports."""
