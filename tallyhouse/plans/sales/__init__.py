"""Pipelines for tab-separated shop sales feeds and till closing totals."""
