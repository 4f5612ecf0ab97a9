"""tidesheet: Spark jobs for a nonprofit's data workspace.

Uploaded sheets (donations, volunteer roster), app logs (shifts, feedback) and
upload metadata are typed, cleaned, profiled, checked for quality, summarised
for dashboards, and used to train and score models - all as DataFrame plans
that Spark distributes.
"""
