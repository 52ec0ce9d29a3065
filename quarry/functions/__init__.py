"""Column expressions: text slicing, strict parsing of numbers, dates and times, fixed-width decoding."""
