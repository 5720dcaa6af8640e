"""Plans: multi-step jobs (silver load, gold refresh) and the runnable job entry points."""
