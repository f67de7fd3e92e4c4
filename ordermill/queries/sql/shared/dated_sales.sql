from ($dated_lines) where line_type = 'sale'
