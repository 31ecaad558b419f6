"""Jobs that prepare a text corpus for language-model training.

Every operator takes DataFrames and returns DataFrames; nothing outside this
subpackage depends on it. ``queries`` holds the jobs over a data folder.
"""
