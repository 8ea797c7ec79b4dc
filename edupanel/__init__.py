"""edupanel: Spark jobs over yearly education microdata.

School census, class census, student assessment and national exam tables
are staged, de-duplicated, linked and summarised with DataFrame operations
that run the same for one city or a whole country.  See ``edupanel.plans``
for the jobs and README.md for how to run them.
"""
