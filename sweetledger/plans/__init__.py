"""Jobs over a workbook folder.

Each job takes a session and the folder holding the workbook's tabs, runs one report and
returns its result as a DataFrame. Jobs that produce files (exports, quarantines, stored
tables) write them under the shared output folder (see ``sweetledger.sources.output_dir``)
or a folder passed by the caller. Module-level ``*_SQL`` constants state, in DuckDB SQL
over the same tabs, what a job returns; the tests compare the two.
"""
