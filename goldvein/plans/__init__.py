"""The sales warehouse: silver cleansing, gold star schema, analyses, reports, checks, loads."""
