"""Loan book analyses, implemented as DataFrame transformations.

In each subpackage, ``queries`` runs the operators on the tables in a data folder, and ``sql/``
holds the reference SQL that the tests compare results against.

An id is *known* if it exists in its parent table. Strings are always compared exactly, so a
misspelt status or a whitespace-padded city is a distinct value. A loan's payments are *in order*
when sorted by ``month_number`` and then ``emi_id``; a month posted twice counts as two rows.
"""
