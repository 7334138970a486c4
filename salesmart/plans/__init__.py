"""Multi-step jobs: publishing table sets, the warehouse loads, and one entry
point per query that reads its tables from a folder."""
