"""Jobs: each takes a session and the folder holding the input tables and
returns a DataFrame.  They compose the operators into the plans a data team
runs, and are the public entry points of the library."""
