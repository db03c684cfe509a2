-- The labels of the stay classes in the order of their count columns; the earlier wins a tie.
SELECT ['SHORT_STAY', 'ERRONEOUS_DATA', 'STANDARD_STAY', 'STANDARD_EXTENDED_STAY', 'LONG_STAY']
    AS labels
