"""Column-level building blocks: text cleaning, flag parsing, dates, measures."""
