"""Column expressions: time parsing, scoring rules, exact measures, codecs."""
