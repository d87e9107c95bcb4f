"""A/B tests: assignment, exposure log cleaning, inference and diagnostics.

Analyses take *exposures*: one row per unit with `experiment_name`, `variant`, `converted` and the
cleaned measures. Multiple experiments are analysed in a single pass.
"""
