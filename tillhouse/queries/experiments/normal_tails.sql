-- An expression: both standard normal tails beyond the column `z`, by Simpson's rule.
list_sum([
    exp(-pow(abs(z) + step / 1000, 2) / 2) * if(step IN (0, 8000), 1, if(step & 1 = 1, 4, 2))
    FOR step IN range(8001)
]) / 3000 * sqrt(2 / pi())
