"""Stage plans (panels, labels, features, audits, scoring, model, watchlists) and runnable jobs."""
