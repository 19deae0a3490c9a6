"""Column expressions over text and MLlib vectors, and their SQL restatements."""
