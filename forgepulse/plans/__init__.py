"""The models: staging, facts, the contributor dimension, KPIs and marts."""
