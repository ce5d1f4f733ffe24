"""Features, models and evaluation for fares, tips and demand.

Row-level data stays on the executors. Only model components, such as vocabularies, cross-product
matrices and tree ensembles, are collected to the driver.
"""
