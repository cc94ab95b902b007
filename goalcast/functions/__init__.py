"""Column expressions for dates, numbers, match outcomes, odds and Poisson probabilities."""
