"""Lowercase stop words for English, German, French and Spanish."""

ENGLISH = """
    a an and are as at be been but by can do for from had has have in is it not of on or that the
    there this to was were will with
"""
GERMAN = """
    auch auf das dem den der des die ein eine es für im in ist mit nicht sich sind und von war zu
"""
FRENCH = """
    à au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
"""
SPANISH = "a al con de del el en es la las lo los no para por que se su un una y"

STOP_WORDS = sorted(
    {*ENGLISH.split(), *GERMAN.split(), *FRENCH.split(), *SPANISH.split()}
)
