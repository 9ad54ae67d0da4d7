"""layercake: user-registration layers (bronze, silver, gold) built as Spark jobs.

Registration CSV lines land as text, are cleaned and merged into one record per
e-mail address, and are counted into an age-band report. Every step is a
DataFrame transformation so that the same code runs on a laptop or a cluster.
"""
