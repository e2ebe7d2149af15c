"""Models trained on past reconciliations: match scores, late postings, funding needs, exception patterns."""
