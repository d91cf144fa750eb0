"""Reports. Each takes a session and a data folder or source, and returns a DataFrame.

Unless a report says otherwise it counts the usable arrivals: records with an origin, a listed destination state
and a listed port, repeats included. Reports reduce those to counts per combination of codes before they rank,
share out or join anything, so a dominant port, state or origin costs no more than any other.
"""
