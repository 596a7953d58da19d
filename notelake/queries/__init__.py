"""Ready-made entry points, each a function of a session and a folder of input tables.

An entry point that stores tables does so in a fresh lake in shared scratch space, and returns
what it reads back from there. To keep the tables, call the same job in `notelake.plans` or
`notelake.streaming` with a lake of your own.
"""
