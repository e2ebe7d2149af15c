"""Follow-up matching of open items after daily reconciliation: late, near-match, bundled and batched postings."""
