"""Column expressions and the text formats they recognise."""
