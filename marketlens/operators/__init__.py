"""DataFrame-to-DataFrame operators of every warehouse layer.

None of them triggers an action: each returns a lazy DataFrame, so chains of
operators compose into one plan that Catalyst optimises as a whole.
"""
