"""Column expressions shared by the operators: code decoding, schedule times, tokens and vector arithmetic."""
