"""Column expressions shared by the jobs: text, tokens, vectors and request bodies."""
