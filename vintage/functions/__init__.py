"""Column expressions: payload parsing and encoding, exact rounding, time parsing."""
