"""Query plans: cleaning, marts, reports, feed operations, title history, keywords,
passenger imputation and models. Each function maps DataFrames to a DataFrame;
``reelhouse.plans.jobs`` binds them to a folder of source tables."""
