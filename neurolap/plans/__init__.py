"""Jobs: operators composed over the tables of a folder, one function per result.

Each job takes a Spark session and the folder holding the tables and returns a DataFrame.
Jobs that use a small intermediate table several times (KPI rows, user-races, the gate's
control rows) checkpoint it to the session's checkpoint folder on the way; nothing is
collected to the driver.
"""
