"""A small ledger in which every row covers a boundary case of a check, described in the ``why`` column."""

import csv
from datetime import date

from stockproof.sources.schemas import CODE, DAY, ID, SCHEMAS

_CSV_TABLES = {
    "products": """
product_id,product_code,why
1,P-1,
2,P-2,product 9 is absent
""",
    "warehouses": """
warehouse_id,warehouse_code,why
1,MAIN,warehouse 9 is absent
""",
    "reservation_owners": """
owner_id,why
33,same number as a line id
,a null owner must not hide the dangling reservations
""",
    "lots": """
lot_id,lot_code,lot_date,product_id,warehouse_id,unit_price,qty,received_qty,on_hand_qty,initial_value,current_value,why
0,LOT-0,2024-01-02,1,1,10,10,10,10,100,90,id equals the floor
1,LOT-1,2024-01-02,1,1,100,10,10,4,1000,400,part-issued
2,LOT-2,2024-01-02,2,1,10,10,10,10,100,99,drifted
3,LOT-3,2024-01-02,1,1,10,10,10,10,100,100.004,equal once rounded
4,LOT-4,2024-01-02,1,1,10,10,10,10.0004,100.004,100.005,drifted: 0.001 apart but rounds apart
5,LOT-5,2024-01-02,1,1,10,10,11,10,100,90,received quantity differs
6,LOT-6,2024-01-02,9,9,10,10,10,10,100,90,drifted with NULL labels
7,LOT-7,2024-01-02,1,1,10,10,10,10,100,,NULL value
""",
    "stock_docs": """
doc_id,doc_code,doc_date,doc_subtype,why
1,DOC-1,2024-01-20,1,old
2,DOC-2,2024-01-25,1,last active day before the window
3,DOC-3,2024-01-27,1,first day of the window
4,DOC-4,2024-01-28,0,cancelled
5,DOC-5,2024-01-29,1,no lines
6,DOC-6,2024-02-15,1,after as_of
""",
    "doc_lines": """
line_id,doc_id,product_id,product_code,line_date,line_type,flags,qty,unit_price,net_value,why
10,1,1,P-1,2024-01-20,0,0,1,100,100,mismatch below the cutoff
11,1,1,P-1,2024-01-20,0,0,0,101,12,owns the corrections
12,1,1,P-1,2024-01-20,0,0,1,100,100,no movement but too old
20,2,1,P-1,2024-01-25,0,0,1,100,90,mismatch on the cutoff id itself
21,2,1,P-1,2024-01-25,0,0,1,100,90,unbalanced although dated before the window
30,3,1,P-1,2024-01-27,0,0,3,100,301.2,two movements that balance
31,3,1,P-1,2024-01-27,0,0,0.9,100,505,two movements that balance
32,3,2,P-2,2024-01-27,0,0,-2,10,-20,unbalanced with negative amounts
33,3,1,OWN-CODE,2024-01-27,0,0,1,100,100,unposted: only a reservation has this owner id
34,3,1,P-1,2024-01-27,0,4097,1,100,100,kit bit set
35,3,1,P-1,2024-01-27,0,0,0.0001,0.001,0,zero line on both bounds
36,3,1,P-1,2024-01-27,0,0,0,5,0,unposted: only the quantity is zero
37,3,1,P-1,2024-01-27,0,0,,5,0,unposted: NOT (NULL AND false) is true
38,3,1,P-1,2024-01-27,0,0,,0,0,NOT (NULL AND true) is NULL
39,3,1,P-1,2024-01-27,1,0,1,100,1,mismatch on an exempt type
40,4,1,P-1,2024-01-28,0,0,1,100,100,no movement but cancelled
41,4,1,P-1,2024-01-28,0,0,1,100,105,unbalanced although its document is cancelled
50,99,1,P-1,2024-01-29,0,0,1,100,100,no movement but no header either
60,6,1,P-1,2024-02-15,0,0,1,100,100,unposted: the window has no upper bound
""",
    "movements": """
movement_id,movement_type,movement_subtype,flags,owner_id,lot_id,product_id,movement_date,qty,amount,why
100,37,0,0,10,1,1,2024-01-20,1,150,mispriced but too old
101,37,89,16,11,1,1,2024-01-20,0,3,a price correction
102,37,89,20,11,1,1,2024-01-20,0,4,a price correction
103,37,89,48,11,1,1,2024-01-20,0,5,has bit 16 but is neither 16 nor 20
104,37,0,0,20,1,1,2024-01-25,1,100,first movement of the cutoff line
105,37,0,16,21,1,1,2024-01-25,1,100,correction flag without the subtype
106,37,0,0,30,1,1,2024-01-27,1,100.2,exactly on the price tolerance
107,37,0,0,30,1,1,2024-01-27,2,201,mispriced with two corrections
108,37,0,0,31,1,1,2024-01-27,0.9,500,exactly on the quantity bound
109,37,0,0,31,1,1,2024-01-27,0,5,zero divisor must not raise
110,37,0,0,32,2,2,2024-01-27,-2,-18,mispriced with negative quantity and no correction
111,37,0,0,39,99,1,2024-01-27,1,999,lot is absent
112,37,0,0,41,1,1,2024-01-28,1,100,
200,26,0,0,33,1,1,2024-01-28,1,0,owner exists
201,26,0,0,30,1,1,2020-01-01,1,7,dangling: any age; must not count towards line 30
202,26,0,0,,99,9,2024-01-28,1,0,dangling with NULL owner and NULL labels
203,26,0,0,77,1,1,2024-01-28,1,0,dangling with the same labels as 201
""",
}


def _parse_table(name: str) -> list[dict]:
    parsers_by_type = {ID: int, CODE: int, DAY: date.fromisoformat}
    parsers = {
        field.name: parsers_by_type.get(field.dataType, str) for field in SCHEMAS[name]
    }
    return [
        {
            column: parse(record[column]) if record[column] else None
            for column, parse in parsers.items()
        }
        for record in csv.DictReader(_CSV_TABLES[name].strip().splitlines())
    ]


EDGE_TABLES = {name: _parse_table(name) for name in _CSV_TABLES} | {
    "line_index": _parse_table("doc_lines")
}
