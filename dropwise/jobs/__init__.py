"""The jobs that run in production: folders in, folders out.

A streaming job takes the session, its drop folders, its output folders and a `Run`, and returns the
started query. Where the output may be `None`, the job then only previews its result on the console.
"""
