"""Ready-made runs over an archived dataset.

Every plan is a function of a session and a dataset folder. It points a job or an operator at the
dataset's tables, gives it fresh places to write, and returns the result as a DataFrame.
"""
