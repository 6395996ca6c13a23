-- Work orders with their creator's name, joined on staff id.
SELECT s.id AS staff_id, w.title, w.type, s.name AS creator, w.state, w.create_time
FROM work_order w JOIN staff s ON s.id = w.create_person_id
