"""Column expressions for labels, ratios, monetary amounts and decisions, plus SQL builders for wide tables."""
