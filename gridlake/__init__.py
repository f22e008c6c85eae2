"""gridlake: Spark jobs for wind forecast and electricity order book feeds.

Cleaning, joining and summarising a half-hourly wind generation forecast and
a day-ahead order book, written as Spark DataFrame plans that partition and
shuffle on their keys and never gather a feed on the driver.
"""
