"""Reconciliation analytics: feed quality, audit trail, match key quality, exception and drawdown summaries."""
