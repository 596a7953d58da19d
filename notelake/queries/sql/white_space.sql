-- A regular expression for the white space at either end of a text.
'^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$'
